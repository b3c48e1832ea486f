"""CLI entry point, also usable as the application file for ``spark-submit``."""

from fitwright.cli import main

if __name__ == "__main__":
    main()

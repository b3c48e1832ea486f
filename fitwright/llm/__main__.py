"""CLI entry point for corpus jobs: ``python -m fitwright.llm JOB ...``."""

from fitwright.cli import build_parser, discover_jobs, main
from fitwright.llm import queries

if __name__ == "__main__":
    main(parser=build_parser(discover_jobs([queries]), streams={}))

"""Table, text and CSV I/O, record parsing, and quarantine of invalid records."""

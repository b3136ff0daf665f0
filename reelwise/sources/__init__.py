"""Table storage backends: file systems, relational databases and CSV exports."""

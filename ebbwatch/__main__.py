"""CLI entry point: ``python -m ebbwatch --help``."""

from ebbwatch.cli import main

if __name__ == "__main__":
    main()

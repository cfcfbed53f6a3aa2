"""Corpus CLI entry point: ``python -m ebbwatch.llm --help``."""

from ebbwatch.llm.cli import main

if __name__ == "__main__":
    main()

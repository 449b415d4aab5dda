"""CLI entry point for ``python -m studylog`` and ``spark-submit``."""

from studylog.cli import main

if __name__ == "__main__":
    main()

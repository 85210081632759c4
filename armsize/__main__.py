"""CLI entry point for ``python -m armsize`` and ``spark-submit``."""

from armsize.cli import main

if __name__ == "__main__":
    main()

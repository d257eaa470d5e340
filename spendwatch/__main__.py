"""CLI entry point. Run ``python -m spendwatch``, or pass this file to ``spark-submit``."""

from spendwatch.cli import main

if __name__ == "__main__":
    main()

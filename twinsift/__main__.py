"""CLI entry point. Run with ``python -m twinsift`` or pass this file to ``spark-submit``."""

from twinsift.cli import main

if __name__ == "__main__":
    main()

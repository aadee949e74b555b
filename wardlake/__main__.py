"""CLI entry point. Run ``python -m wardlake`` or pass this file to ``spark-submit``."""

from wardlake.cli import main

if __name__ == "__main__":
    main()

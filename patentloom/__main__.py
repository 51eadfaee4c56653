"""CLI entry point. Run ``python -m patentloom`` or pass this file to ``spark-submit``."""

from patentloom.cli import main

if __name__ == "__main__":
    main()

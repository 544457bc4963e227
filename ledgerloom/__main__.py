"""CLI entry point. Run `python -m ledgerloom` or pass this file to `spark-submit`."""

from ledgerloom.cli import main

if __name__ == "__main__":
    main()

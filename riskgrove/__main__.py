"""Entry point for `python -m riskgrove` and for `spark-submit`."""

from riskgrove.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for `python -m tickflow` and `spark-submit tickflow/__main__.py`."""

from tickflow.cli import main

if __name__ == "__main__":
    main()

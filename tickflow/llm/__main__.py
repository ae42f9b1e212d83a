"""CLI entry point for `python -m tickflow.llm` and `spark-submit tickflow/llm/__main__.py`."""

from tickflow.llm.commands import main

if __name__ == "__main__":
    main()

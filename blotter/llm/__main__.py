"""Entry point for running the corpus commands with ``python -m blotter.llm`` or ``spark-submit``."""

from blotter.llm import cli

if __name__ == "__main__":
    raise SystemExit(cli.main())

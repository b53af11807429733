"""CLI entry point for the text jobs: ``python -m speechtables.llm JOB CORPUS``."""

from speechtables.cli import main
from speechtables.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

"""CLI entry point for ``python -m speechtables`` and ``spark-submit``."""

from speechtables.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m tierforge`` and for ``spark-submit``."""

from tierforge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

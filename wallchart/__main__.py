"""Entry point for ``python -m wallchart`` and ``spark-submit``."""

from wallchart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

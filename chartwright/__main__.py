"""Entry point for ``python -m chartwright`` and spark-submit."""

from chartwright.cli import main

if __name__ == "__main__":
    main()

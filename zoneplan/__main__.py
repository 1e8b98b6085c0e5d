"""Entry point for ``python -m zoneplan`` and spark-submit."""

from zoneplan.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m beamledger`` and ``spark-submit``."""

from beamledger.cli import main

if __name__ == "__main__":
    main()

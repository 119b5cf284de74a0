"""Entry point for ``python -m plantledger`` and ``spark-submit``."""

from plantledger.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m gridreach`` and ``spark-submit``."""

from gridreach.cli import main

if __name__ == "__main__":
    main()

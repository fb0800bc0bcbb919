"""Entry point for ``python -m desklens`` and ``spark-submit``."""

from desklens.cli import main

if __name__ == "__main__":
    main()

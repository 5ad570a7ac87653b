"""Entry point for ``python -m rarefind`` and ``spark-submit``."""

from rarefind.cli import main

if __name__ == "__main__":
    main()

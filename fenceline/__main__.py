"""Entry point for ``python -m fenceline`` and the application script for ``spark-submit``."""

from fenceline.cli import main

if __name__ == "__main__":
    main()

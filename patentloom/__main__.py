"""Entry point for ``python -m patentloom``; this file can also be passed to ``spark-submit``."""

from patentloom.cli import main

if __name__ == "__main__":
    main()

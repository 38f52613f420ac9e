"""Run a job with ``python -m cardsieve`` or by passing this file to ``spark-submit``."""

from cardsieve.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m shelfsearch`` and ``spark-submit``."""

from shelfsearch.cli import main

if __name__ == "__main__":
    main()

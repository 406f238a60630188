"""Entry point for ``python -m wardflow`` and ``spark-submit``."""

from wardflow.cli import main

main()

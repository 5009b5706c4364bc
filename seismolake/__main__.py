"""Entry point for ``python -m seismolake`` and ``spark-submit``."""

from seismolake.cli import main

main()

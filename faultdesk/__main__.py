"""Entry point for ``python -m faultdesk``; can also be passed to ``spark-submit``."""

from faultdesk.cli import main

main()

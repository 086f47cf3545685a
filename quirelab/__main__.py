"""Entry point for ``python -m quirelab``."""

from quirelab.cli import main

main()

"""Entry point for ``python -m gatelag`` and ``spark-submit``."""

import sys

from gatelag.cli import main

if __name__ == "__main__":
    sys.exit(main())

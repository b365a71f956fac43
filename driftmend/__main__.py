"""CLI entry point for ``python -m driftmend`` and ``spark-submit``."""

import sys

from driftmend.cli import main

if __name__ == "__main__":
    sys.exit(main())

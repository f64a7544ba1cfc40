"""Entry point for ``python -m plazaflow`` and ``spark-submit``."""

import sys

from plazaflow.cli import main

if __name__ == "__main__":
    sys.exit(main())

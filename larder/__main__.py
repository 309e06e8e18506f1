"""CLI entry point for ``python -m larder`` and ``spark-submit``."""

import sys

from larder.cli import main

sys.exit(main())

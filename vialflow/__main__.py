"""Entry point for `python -m vialflow` and for spark-submit."""

import sys

from vialflow.cli import main

sys.exit(main())

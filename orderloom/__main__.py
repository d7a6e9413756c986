"""Entry point for `python -m orderloom` and spark-submit."""

import sys

from orderloom.cli import main

sys.exit(main())

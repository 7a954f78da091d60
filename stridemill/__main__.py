"""Entry point for ``python -m stridemill``. This file can also be passed to ``spark-submit``."""

import sys

from stridemill.cli import main

sys.exit(main())

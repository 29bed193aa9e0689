"""Entry point for ``python -m auditloom``."""

import sys

from auditloom.cli import main

sys.exit(main())

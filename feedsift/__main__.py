"""Command-line entry point."""

import sys

from feedsift.cli import main

sys.exit(main())

import sys

from legible.cli import main

sys.exit(main())

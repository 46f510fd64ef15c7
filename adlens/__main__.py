import sys

from adlens.cli import main

sys.exit(main())

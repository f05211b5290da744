import sys

from foliomart.cli import main

sys.exit(main())

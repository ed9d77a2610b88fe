import sys

from landwise.cli import main

sys.exit(main())

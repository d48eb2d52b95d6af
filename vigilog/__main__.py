import sys

from vigilog.cli import main

sys.exit(main())

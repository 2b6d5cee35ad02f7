import sys

from seasonkeep.cli import main

sys.exit(main())

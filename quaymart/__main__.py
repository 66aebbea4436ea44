import sys

from quaymart.cli import main

sys.exit(main())

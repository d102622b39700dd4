import sys

from scorebook.cli import main

sys.exit(main())

import sys

from demandline.cli import main

sys.exit(main())

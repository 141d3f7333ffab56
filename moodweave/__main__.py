"""``python -m moodweave <job> --input ... --output ...``"""

import sys

from moodweave.plans.cli import main

sys.exit(main())

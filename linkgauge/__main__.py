from linkgauge.cli import main

raise SystemExit(main())

from wardledger.cli import main

raise SystemExit(main())

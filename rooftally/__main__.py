from rooftally.cli import main

main()

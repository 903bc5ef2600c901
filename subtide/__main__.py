from subtide.cli import main

main()

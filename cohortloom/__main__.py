from cohortloom.cli import main

main()

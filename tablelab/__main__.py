from tablelab.cli import main

main()

from auscult.cli import main

main()

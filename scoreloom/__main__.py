from scoreloom.cli import main

main()

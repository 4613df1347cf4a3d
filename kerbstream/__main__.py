from kerbstream.cli import main

main()

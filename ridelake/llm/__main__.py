from ridelake.llm.cli import main

main()

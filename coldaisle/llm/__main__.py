from coldaisle.catalog import get_module_jobs
from coldaisle.cli import main
from coldaisle.llm import queries

main(offered=get_module_jobs(queries))

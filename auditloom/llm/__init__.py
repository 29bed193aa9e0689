"""Text corpus preparation for language model training.

Each module implements one DataFrame operator, and :mod:`auditloom.llm.jobs` applies them to the
tables in an input directory. See this package's ``README.md`` for an overview. The rest of the library
does not depend on this package.
"""

from auditloom.session import register_modules_by_value

register_modules_by_value(__name__)

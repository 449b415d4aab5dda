"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenisation.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string
``text``, and returns one row per input row, with the input columns plus its output columns.
An output column overwrites an input column of the same name; other extra columns have no effect.
Empty input produces empty output. Rows with the same id and text count as one *document* and all
get the same result; a null id is treated like any other id.
"""

from studylog.session import pickle_module_by_value

# Executor code may use this subpackage, and other modules only if they are also pickled by value.
pickle_module_by_value(__name__)

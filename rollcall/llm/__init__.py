"""Operations that turn a raw text corpus into language-model training data.

Every operator takes DataFrames with an id and a text column and keeps the
same habits: it selects only the columns it needs (so extra or clashing
columns are harmless), reads NULL text as empty, gives repeated rows a result
each, and keeps its written stages in the session's shared checkpoint folder.
"""

"""Jobs that turn crawled text into language-model training data.

Each module holds one operator with its own general interface;
``queries`` applies them to a folder of tables.  Nothing outside this
package imports it.
"""

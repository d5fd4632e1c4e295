"""Discovery of the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from pagesift import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in this package's query modules, keyed by name."""
    module_names = [
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module_name in module_names
        if module_name != __name__ and not module_name.endswith("_sql")
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }

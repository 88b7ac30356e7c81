from __future__ import annotations

import pytest

from pitlane.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="pitlane-tests")
    yield session
    session.stop()
